"""Entry point for ``python -m tillstar``."""

from tillstar.cli import main

if __name__ == "__main__":
    main()
