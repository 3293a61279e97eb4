"""Entry point for ``python -m touchline`` and for ``spark-submit``."""

from touchline.cli import main

if __name__ == "__main__":
    main()
