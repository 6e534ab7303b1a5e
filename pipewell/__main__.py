"""Entry point for ``python -m pipewell`` and for spark-submit."""

from pipewell.cli import main

raise SystemExit(main())
