"""CLI entry point for ``python -m lapframe`` and ``spark-submit``."""

from lapframe.cli import main

if __name__ == "__main__":
    main()
