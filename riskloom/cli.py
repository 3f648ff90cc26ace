"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import RiskloomError
from riskloom.jobs import (
    decision_review,
    end_to_end,
    evaluation,
    experiments,
    feature_audit,
    feature_store,
    landing,
    monitoring,
    profiling,
    scoring,
    splits,
    study,
    training,
)
from riskloom.ml.search import SEARCH_SPACES, SearchSpace
from riskloom.session import build_session
from riskloom.streaming import request_scoring, score_drift

JOBS: dict[str, Callable] = {
    "land": landing.land_folder,
    "merge": landing.merge_delivery,
    "profile": profiling.profile_tables,
    "scorecard": profiling.write_scorecard,
    "dictionary": profiling.write_dictionary,
    "compare-applications": profiling.compare_applications,
    "split": splits.store_split,
    "verify-split": splits.verify_split,
    "audit": feature_audit.audit_features,
    "build-store": feature_store.build_feature_store,
    "refresh-store": feature_store.refresh_feature_store,
    "baselines": experiments.run_baselines,
    "compare-models": experiments.compare_candidates,
    "tune": experiments.tune,
    "search-compact": experiments.search_compact_model,
    "overfit-gap": experiments.overfit_gaps,
    "choose-threshold": evaluation.choose_threshold,
    "evaluate": evaluation.evaluate_on_holdout,
    "explain": evaluation.explain_model,
    "study": study.run_study,
    "train": training.train_final_model,
    "register": training.train_and_register,
    "compare-versions": scoring.review_versions,
    "promote": training.promote_version,
    "score-ids": scoring.score_id_list,
    "score-all": scoring.score_store,
    "score-forms": scoring.score_forms,
    "answer-requests": request_scoring.serve_requests,
    "explain-decisions": decision_review.explain_decisions,
    "audit-fairness": decision_review.audit_fairness,
    "drift-report": monitoring.write_drift_report,
    "pool-drift": monitoring.write_pool_drift_report,
    "prediction-drift": monitoring.check_prediction_drift,
    "monitor": monitoring.monitor_weeks,
    "retrain": monitoring.retrain_on_drift,
    "fix-score-baseline": score_drift.fix_baseline,
    "track-score-drift": score_drift.track_score_drift,
    "run-all": end_to_end.decide_from_extracts,
}


def _get_search_space(name: str) -> SearchSpace:
    if name not in SEARCH_SPACES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SEARCH_SPACES)}")
    return SEARCH_SPACES[name]


# argparse settings for non-path parameters. Optional parameters that are not listed here can only
# be set from Python.
_ARGUMENTS = {
    "keys": {"nargs": "+", "help": "the columns that identify a row"},
    "version": {"type": int, "help": "a registered model version"},
    "--names": {"nargs": "+", "help": "only these tables"},
    "--seed": {"type": int},
    "--strict": {"action": "store_true", "help": "fail if any check does"},
    "--space": {"type": _get_search_space, "metavar": "{thorough,compact}"},
    "--promote": {"action": argparse.BooleanOptionalAction},
    "--threshold": {"type": float, "help": "flag applicants from this probability on"},
    "--store-path": {"help": "take the feature columns from this feature store"},
    "--weeks": {"nargs": "+", "type": date.fromisoformat, "metavar": "MONDAY"},
    "--interval": {
        "help": "keep running and look for input this often, such as '10 seconds'"
    },
    "--files-per-batch": {"type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_ARGUMENTS.get(parameter.name, {})
                )
            elif option in _ARGUMENTS:
                subparser.add_argument(
                    option, default=parameter.default, **_ARGUMENTS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, preview any DataFrames it returns, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = JOBS[name](build_session(f"riskloom {name}"), **args)
    except RiskloomError as error:
        print(f"riskloom {name}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    for output in result if isinstance(result, tuple) else [result]:
        if isinstance(output, DataFrame):
            output.show()
    return 0
