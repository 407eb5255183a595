"""Run a job from the command line: ``python -m foldwise train|score --config job.yaml``."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from foldwise.plans.config import JobConfig, load_config, section
from foldwise.plans.scoring import score
from foldwise.plans.training import train
from foldwise.session import build_session


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config", required=True, help="a YAML or JSON configuration"
    )
    common_parser.add_argument(
        "--artifacts", help="the artifact folder, in place of the configured one"
    )
    common_parser.add_argument(
        "--test", help="the table to score, in place of the configured one"
    )

    parser = argparse.ArgumentParser(prog="foldwise")
    subparsers = parser.add_subparsers(dest="job", required=True)
    train_parser = subparsers.add_parser(
        "train", parents=[common_parser], help="fit, measure and save a model"
    )
    train_parser.add_argument(
        "--train", help="the training table, in place of the configured one"
    )
    score_parser = subparsers.add_parser(
        "score", parents=[common_parser], help="write a saved model's predictions"
    )
    score_parser.add_argument(
        "--output", help="where to write, in place of the configured path"
    )
    return parser


def _configure_logging(settings: Mapping[str, Any]) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if settings["log_file"]:
        handlers.append(logging.FileHandler(settings["log_file"]))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("foldwise").setLevel(settings["level"].upper())


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its report."""
    args = _parser().parse_args(argv)
    config = load_config(args.config)
    JobConfig.parse(config)
    _configure_logging(section(config, "logging"))
    spark = build_session()
    if args.job == "train":
        report = train(spark, config, args.train, args.test, args.artifacts).scores
    else:
        report = score(spark, config, args.test, args.artifacts, args.output).report
    report.table(spark).show(n=1000, truncate=False)


if __name__ == "__main__":
    main()
