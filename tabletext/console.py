"""Short run reports for the person who started a job."""

from __future__ import annotations

import sys


def tell(title: str, values: dict[str, object]) -> None:
    """Print ``title`` and one indented line per value to standard error,
    which leaves standard output to a job's own result."""
    lines = [title, *(f"  {name}: {value}" for name, value in values.items())]
    print("\n".join(lines), file=sys.stderr, flush=True)
