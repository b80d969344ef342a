"""Command line: train the model, score a policy table, or load delivered CSV files.

    python -m claimrate train DATA_DIR --model-path PATH [--model-name NAME] [--seed N]
    python -m claimrate score DATA_DIR --model-path PATH --output PATH [--model-name NAME]
    python -m claimrate ingest DATA_DIR --target PATH

Under ``spark-submit`` the session comes from the submitted configuration;
``--master`` starts a local session instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimrate.config import DEFAULT_SEED
from claimrate.plans import ingest, scoring, training
from claimrate.session import build_session


def _session(master: str | None, checkpoint_dir: str | None) -> SparkSession:
    if master:
        return build_session(master, checkpoint_dir=checkpoint_dir)
    builder = SparkSession.builder.appName("claimrate")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimrate", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="start a local session, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and working data")
    sub = parser.add_subparsers(dest="command", required=True)

    train = sub.add_parser("train", help="tune, refit, evaluate and save the model")
    train.add_argument("data_dir")
    train.add_argument("--model-path", required=True)
    train.add_argument("--model-name", default=training.DEFAULT_MODEL_NAME)
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)

    score = sub.add_parser("score", help="score every policy row with a saved model into a new table")
    score.add_argument("data_dir")
    score.add_argument("--model-path", required=True)
    score.add_argument("--model-name", default=training.DEFAULT_MODEL_NAME)
    score.add_argument("--output", required=True)

    load = sub.add_parser("ingest", help="load delivered CSV files into the policy store once")
    load.add_argument("data_dir")
    load.add_argument("--target", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.master, args.checkpoint_dir)
    if args.command == "train":
        training.build_claim_frequency_model(
            spark, args.data_dir, model_path=args.model_path, model_name=args.model_name, seed=args.seed
        ).show(truncate=False)
    elif args.command == "score":
        out = scoring.score_policy_table(
            spark, args.data_dir, model_path=args.model_path, model_name=args.model_name, output_path=args.output
        )
        print(f"scored {out.count()} rows into {args.output}")
    else:
        print(f"policy store holds {ingest.ingest_policy_csv_if_absent(spark, args.data_dir, args.target).count()} rows")


if __name__ == "__main__":
    main()
