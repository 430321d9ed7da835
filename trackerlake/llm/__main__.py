"""Entry point for ``python -m trackerlake.llm``."""

from trackerlake.llm.cli import main

if __name__ == "__main__":
    main()
