"""Entry point for ``python -m takerflow`` and for ``spark-submit``."""

from takerflow.cli import main

if __name__ == "__main__":
    main()
