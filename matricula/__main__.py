"""CLI entry point: ``python -m matricula --help``."""

from matricula.cli import main

if __name__ == "__main__":
    main()
