"""Entry point for ``python -m flawmill`` and ``spark-submit``."""

from flawmill.cli import main

if __name__ == "__main__":
    main()
