"""Run one job from the command line.

    python -m shoplens <job> <table_folder> [<output_folder>]

Without an output folder the first rows are shown; with one, the result is
written there as Parquet (an existing folder is refused). ``python -m
shoplens --list`` names the jobs. Exit status 2 marks a usage error, 1 a
failed job.
"""

from __future__ import annotations

import inspect
import sys

from shoplens.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args == ["--list"]:
        print("\n".join(job_names()))
        return 0
    if len(args) not in (2, 3) or args[0] not in job_names():
        print("usage: python -m shoplens <job> <table_folder> [<output_folder>]"
              "  (python -m shoplens --list names the jobs)", file=sys.stderr)
        return 2
    from shoplens.session import build_session
    spark = build_session()
    try:
        result = getattr(jobs, args[0])(spark, args[1])
        if len(args) == 3:
            result.write.mode("errorifexists").parquet(args[2])
        else:
            result.show(50, truncate=False)
    except Exception as exc:
        print(f"{args[0]} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
