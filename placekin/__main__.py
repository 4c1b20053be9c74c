"""Entry point for ``python -m placekin`` and ``spark-submit``."""

from placekin.cli import main

if __name__ == "__main__":
    main()
