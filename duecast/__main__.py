"""Entry point for ``python -m duecast``."""

from duecast.cli import main

if __name__ == "__main__":
    main()
