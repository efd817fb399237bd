"""Text classification with a pretrained transformer, supplied as an ONNX file and a ``tokenizer.json``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.columns import name_at
from foldline.functions.scores import argmax_class
from foldline.models.files import broadcast_file, create_onnx_session
from foldline.models.network import log_softmax
from foldline.operators.scoring import RowScorer, ScoreBatch, ScoringError


def build_transformer_scorer(
    spark: SparkSession,
    model_path: str,
    tokenizer_path: str,
    columns: Sequence[str],
    max_tokens: int = 512,
    split_long: bool = False,
    collection: DataFrame | None = None,
) -> RowScorer:
    """Build a scorer that outputs one probability column per class. The model's first output must be the logits.

    Texts are never truncated. A text with more than ``max_tokens`` subword tokens fails with ``too_long``,
    unless ``split_long`` is set, in which case it is scored as the length-weighted average of consecutive
    windows. If a ``collection`` DataFrame of files is given, both paths are looked up in it.
    """
    model_bc, tokenizer_bc = (
        broadcast_file(spark, path, collection) for path in (model_path, tokenizer_path)
    )
    batch_size = RowScorer.batch_size

    def load_scorer() -> ScoreBatch:
        from tokenizers import Tokenizer

        session = create_onnx_session(model_bc.value)
        tokenizer = Tokenizer.from_buffer(tokenizer_bc.value)
        tokenizer.no_padding()
        # Tokens beyond the first window are returned as additional windows in Encoding.overflowing.
        tokenizer.enable_truncation(max_tokens)
        encoding_fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_fields = {
            model_input.name: encoding_fields[model_input.name]
            for model_input in session.get_inputs()
        }

        def predict_probabilities(windows: list) -> np.ndarray:
            feeds = {
                name: np.zeros((len(windows), max(map(len, windows))), np.int64)
                for name in input_fields
            }
            for row, window in enumerate(windows):
                for name, field in input_fields.items():
                    feeds[name][row, : len(window)] = getattr(window, field)
            return np.exp(log_softmax(session.run(None, feeds)[0].astype(np.float64)))

        def score_batch(texts: list[str | None]) -> list[list[float]]:
            if not all(text and text.strip() for text in texts):
                raise ScoringError("no_text")
            windows_per_text = [
                [encoding, *encoding.overflowing]
                for encoding in map(tokenizer.encode, texts)
            ]
            if not split_long and any(len(windows) > 1 for windows in windows_per_text):
                raise ScoringError("too_long")
            windows = [
                window for text_windows in windows_per_text for window in text_windows
            ]
            batches = [
                windows[start : start + batch_size]
                for start in range(0, len(windows), batch_size)
            ]
            window_probs = np.vstack(
                [predict_probabilities(batch) for batch in batches]
            )
            offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
            weighted = np.add.reduceat(
                window_probs * np.array([len(window) for window in windows])[:, None],
                offsets,
            )
            return (weighted / weighted.sum(axis=1, keepdims=True)).tolist()

        return score_batch

    return RowScorer(load_scorer, ", ".join(f"{name} double" for name in columns))


def with_top_label(
    scored_df: DataFrame, columns: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Add the most probable ``label`` and its probability as ``confidence``. Ties resolve to the first label."""
    probabilities = F.array(*columns)
    return scored_df.withColumns(
        {
            "label": name_at(labels, argmax_class(probabilities)),
            "confidence": F.array_max(probabilities),
        }
    )
