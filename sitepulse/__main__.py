"""Run one job over a folder of input tables and write its result as Parquet.

    python -m sitepulse <job> <input_folder> <output_path> [--master local[8]]
"""

from __future__ import annotations

import argparse

from sitepulse import session
from sitepulse.jobs import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sitepulse")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_path")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = session.build_session(master=args.master, app_name=f"sitepulse-{args.job}")
    JOBS[args.job](spark, args.input_folder).write.mode("error").parquet(args.output_path)


if __name__ == "__main__":
    main()
