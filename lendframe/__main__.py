"""Entry point for ``python -m lendframe`` and ``spark-submit``."""

from lendframe.cli import main

if __name__ == "__main__":
    main()
