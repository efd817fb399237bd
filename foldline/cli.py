"""Command-line interface for running end-to-end jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from foldline.plans.audio import species
from foldline.plans.fertilizer import recommendation
from foldline.plans.images import (
    augmentation_log,
    classifiers,
    fine_tuning,
    photo_folders,
    scoring,
)
from foldline.plans.load import forecasts, readings, series_files
from foldline.plans.loans import features, intake, payback, submission
from foldline.plans.reviews import corpus, sentiment
from foldline.plans.runs import analysis
from foldline.plans.wellbeing import depression
from foldline.session import build_session

JOBS = {
    "load-ingest": readings.ingest_series,
    "load-search": forecasts.run_parameter_search,
    "load-boosted": forecasts.run_boosted_forecast,
    "load-future": forecasts.run_future_forecast,
    "load-additive": forecasts.run_additive_forecast,
    "load-from-csv": series_files.run_series_forecast,
    "loan-ingest": intake.ingest_applications,
    "loan-features": features.feature_table,
    "loan-payback": payback.run_payback_prediction,
    "loan-submission": submission.run_submission,
    "loan-early-stopping": payback.run_early_stopping,
    "loan-scoring": payback.run_saved_model_scoring,
    "depression": depression.run_stacked_prediction,
    "fertilizer": recommendation.run_recommendation,
    "review-export": corpus.export_and_reload,
    "review-sentiment": sentiment.run_sentiment_scoring,
    "review-transformer": sentiment.transformer_sentiment,
    "training-history": analysis.training_history,
    "bird-species": species.run_species_classification,
    "bird-extension": species.run_species_extension,
    "pneumonia": classifiers.run_pneumonia_detection,
    "pneumonia-resumable": classifiers.run_resumable_training,
    "card-embeddings": classifiers.card_embeddings,
    "cards": classifiers.run_card_identification,
    "photo-folders": photo_folders.run_photo_classification,
    "saved-networks": scoring.run_saved_networks,
    "score-pictures": scoring.run_picture_scoring,
    "augmentation-log": augmentation_log.run_augmented_training,
    "fine-tuning": fine_tuning.run_fine_tuning,
}


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def parse_job_options(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into job kwargs; ``settings.rounds=50`` overrides one field of a default."""
    parameters = inspect.signature(job).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    for override in overrides:
        key, _, text = override.partition("=")
        name, _, field = key.partition(".")
        if name not in options:
            raise ValueError(
                f"unknown option {name!r}; this job has: {', '.join(options) or 'none'}"
            )
        options[name] = (
            replace(options[name], **{field: _parse_value(text)})
            if field
            else _parse_value(text)
        )
    missing = [
        name for name, value in options.items() if value is inspect.Parameter.empty
    ]
    if missing:
        raise ValueError(f"this job needs: {', '.join(missing)}")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    job_help = "\n".join(
        f"  {name:21}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "foldline",
        epilog=f"jobs:\n{job_help.replace('``', '')}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="folder that holds the input tables")
    parser.add_argument(
        "output_dir", help="folder for the job's tables, models and reports"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change an option of the job",
    )
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    args = parser.parse_args(argv)
    try:
        options = parse_job_options(JOBS[args.job], args.set)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldline").setLevel(logging.INFO)
    JOBS[args.job](
        build_session(args.master), args.input_dir, args.output_dir, **options
    )
