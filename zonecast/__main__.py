"""Entry point for `python -m zonecast`."""

from zonecast.cli import main

main()
