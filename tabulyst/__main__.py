"""Entry point for ``python -m tabulyst`` and ``spark-submit``."""

from tabulyst.cli import main

if __name__ == "__main__":
    main()
