"""CLI entry point for ``python -m wattline`` and ``spark-submit``."""

from wattline.cli import main

if __name__ == "__main__":
    main()
