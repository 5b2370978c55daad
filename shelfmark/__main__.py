"""Entry point for ``python -m shelfmark`` and ``spark-submit``."""

from shelfmark.cli import main

if __name__ == "__main__":
    main()
