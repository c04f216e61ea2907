"""Command-line entry point."""

from rinkbook.cli import main

if __name__ == "__main__":
    main()
