"""Run one named job: ``python -m framesift [--master URL] <job> <tables folder> [output folder]``.

Without an output folder the first rows are printed; with one, the result
is written there as Parquet.  Without ``--master`` a local session on all
cores is used; under ``spark-submit`` pass ``--master launcher`` to keep the
launcher's master.
"""

from __future__ import annotations

import sys

from framesift.registry import JOBS
from framesift.session import build_session


def main(argv: list[str]) -> int:
    master = "local[*]"
    if len(argv) >= 2 and argv[0] == "--master":
        master = None if argv[1] == "launcher" else argv[1]
        argv = argv[2:]
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = build_session(master, shuffle_partitions=200 if master is None else 8)
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
