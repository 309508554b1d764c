"""Entry point for ``python -m scorevigil`` and application file for ``spark-submit``."""

from scorevigil.cli import main

if __name__ == "__main__":
    main()
