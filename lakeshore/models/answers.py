"""Batch answer generation from retrieved passages, using a pluggable language model."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.models.embedding import WORD

NO_ANSWER = "The manuals hold nothing on this question."

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


@dataclass(frozen=True)
class Prompt:
    """Model input for a single question."""

    question: str
    context: str
    segment: str | None
    country: str | None

    def text(self) -> str:
        """Render the prompt as a single string for models that take plain text."""
        return (
            "Answer the customer's question using only the passages below.\n\n"
            f"Customer segment: {self.segment or 'unknown'}\n"
            f"Customer country: {self.country or 'unknown'}\n\n"
            f"Passages:\n{self.context}\n\n"
            f"Question: {self.question}"
        )


AnswerModel = Callable[[Sequence[Prompt]], Sequence[str]]


def quote_passages(prompts: Sequence[Prompt]) -> list[str]:
    """Extract the three sentences with the highest word overlap with each question.

    This is the default model and runs offline.
    """

    def extract_answer(prompt: Prompt) -> str:
        question_words = set(WORD.findall(prompt.question.lower()))
        sentences = list(
            dict.fromkeys(filter(None, _SENTENCE_END.split(prompt.context)))
        )
        top_sentences = sorted(
            sentences,
            key=lambda text: -len(question_words & set(WORD.findall(text.lower()))),
        )[:3]
        return " ".join(sentence for sentence in sentences if sentence in top_sentences)

    return list(map(extract_answer, prompts))


def generate_answers(
    contexts: DataFrame, model: AnswerModel = quote_passages, batch_size: int = 16
) -> DataFrame:
    """Add an ``answer`` column and a ``grounded`` flag for answers based on retrieved passages.

    Rows with a null or empty question or context get ``NO_ANSWER`` without calling the model.
    """

    def answer_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.to_pylist()
            answers = _answers(
                model, [Prompt(**row) for row in rows if row], batch_size
            )
            yield pa.array(
                [next(answers) if row else NO_ANSWER for row in rows], pa.string()
            )

    is_grounded = F.expr("coalesce(question != '' AND context != '', false)")
    prompt = F.when(is_grounded, F.struct("question", "context", "segment", "country"))
    answer_udf = F.arrow_udf(answer_batches, "string").asNondeterministic()
    return contexts.withColumns({"answer": answer_udf(prompt), "grounded": is_grounded})


def _answers(
    model: AnswerModel, prompts: Sequence[Prompt], batch_size: int
) -> Iterator[str]:
    for batch in batched(prompts, batch_size):
        answers = model(batch)
        if len(answers) != len(batch):
            raise ValueError(
                f"the model returned {len(answers)} answers for {len(batch)} prompts"
            )
        yield from answers
