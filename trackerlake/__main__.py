"""Entry point for ``python -m trackerlake`` and ``spark-submit``."""

from trackerlake.cli import main

if __name__ == "__main__":
    main()
