"""Command line: ``python -m wordcast <command> ...`` (or through spark-submit).

Commands:

* ``build --corpora DIR --out DIR [--format F] [--strict]`` -- the whole build:
  count tables, ranked model, listing file and line report under ``--out``;
  running it again on the same ``--out`` resumes.  With the format ``sequence``
  or ``text`` it reads corpora as delivered, in ``gram1``, ``gram2`` and
  ``gram3`` under DIR.
* ``top --corpora DIR --out DIR [--k 5]`` -- the top next words of every
  context, written as Parquet.
* ``answer --corpora DIR --out DIR`` -- answers to the request table, as
  Parquet.
* ``check --corpora DIR`` -- lines and unreadable lines per corpus.
"""

from __future__ import annotations

import argparse

from wordcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordcast")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "top", "answer", "check"):
        sub = commands.add_parser(name)
        sub.add_argument("--corpora", required=True, help="folder of the corpus tables")
        if name != "check":
            sub.add_argument("--out", required=True, help="output folder")
        if name == "build":
            sub.add_argument("--format", choices=("parquet", "sequence", "text"),
                             default="parquet")
            sub.add_argument("--strict", action="store_true",
                             help="fail on the first unreadable line")
        if name == "top":
            sub.add_argument("--k", type=int, default=5)
    args = parser.parse_args(argv)

    spark = build_session(f"wordcast-{args.command}")
    from wordcast.operators import ranking
    from wordcast.plans import build, counting, lookups, model
    from wordcast.sources.corpus import CorpusTables

    if args.command == "build" and args.format != "parquet":
        build.build_model_from_delivered(
            spark, [f"{args.corpora}/gram{n}" for n in (1, 2, 3)], args.out, args.format,
            args.strict)
    elif args.command == "build":
        build.write_model_build(spark, CorpusTables.in_folder(args.corpora), args.out,
                                strict=args.strict)
    elif args.command == "top":
        top = ranking.top_next_words(model.model_of_folder(spark, args.corpora), args.k)
        top.write.mode("errorifexists").parquet(args.out)
    elif args.command == "answer":
        lookups.answer_context_requests(spark, args.corpora).write.mode(
            "errorifexists").parquet(args.out)
    else:
        counting.strict_parse_check(spark, args.corpora).orderBy("n").show()


if __name__ == "__main__":
    main()
