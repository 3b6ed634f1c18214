"""Run one job from the command line and write its result as Parquet.

    python -m hindcast <job> <tables_dir> <output_path>
    python -m hindcast --list
"""

from __future__ import annotations

import inspect
import sys

from hindcast import blocks, jobs
from hindcast.session import build_session


def available() -> dict:
    found = {}
    for module in (jobs, blocks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str]) -> int:
    registry = available()
    if argv[:1] == ["--list"]:
        for name in sorted(registry):
            print(name)
        return 0
    if len(argv) != 3 or argv[0] not in registry:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    name, tables_dir, output = argv
    spark = build_session(f"hindcast-{name}")
    registry[name](spark, tables_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
