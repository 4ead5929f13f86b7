"""Command line: ``python -m tripstream JOB DATA_DIR [OUTPUT]``.

Runs one job from the catalogue over the feeds in DATA_DIR and writes its
result as Parquet to OUTPUT (or prints a sample when OUTPUT is omitted).
``python -m tripstream --list`` names the jobs.
"""

from __future__ import annotations

import sys

from tripstream.plans.catalog import JOBS
from tripstream.session import local_session
from tripstream.sources import write_growing_texts, write_table

#: Jobs whose texts grow from row to row.
GROWING_TEXTS = {"running_concat"}


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(f"usage: python -m tripstream JOB DATA_DIR [OUTPUT]; unknown job {argv[0]!r}", file=sys.stderr)
        return 2
    spark = local_session("tripstream-cli")
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        write = write_growing_texts if argv[0] in GROWING_TEXTS else write_table
        write(result, argv[2])
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
