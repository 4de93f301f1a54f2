"""Generate LLM answers to the standard strategy questions for each dashboard scope.

The library does not bundle a model. It builds the prompts and calls a model supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.literals import string_literal_list, string_literal
from tillhouse.reports.chain import WHOLE_CHAIN
from tillhouse.scratch import store

DEFAULT_QUESTIONS = (
    "Where is the business doing best, and why?",
    "What would make more guests loyal?",
    "Which dishes deserve more promotion?",
    "What stands out in how guests order?",
)

_INSTRUCTIONS = (
    "You advise the managers of a restaurant chain. Answer from the figures alone, quote those you "
    "rely on, and end with steps that the managers can take."
)


def build_prompts(
    digests: DataFrame, questions: Sequence[str] = DEFAULT_QUESTIONS
) -> DataFrame:
    """Build a `prompt` per scope and `question`, with the digest but no guest-level data."""
    scope_label = (
        f"IF(scope = '{WHOLE_CHAIN}', 'the whole chain', concat('restaurant ', scope))"
    )
    parts = [
        string_literal(_INSTRUCTIONS),
        f"concat('Figures for ', {scope_label}, ': ', digest)",
        "concat('Question: ', question)",
    ]
    scope_questions = digests.selectExpr(
        "*", f"explode(array({string_literal_list(questions)})) AS question"
    )
    return scope_questions.selectExpr(
        "scope", "question", rf"concat_ws('\n\n', {', '.join(parts)}) AS prompt"
    )


def generate_answers(
    prompts: DataFrame,
    client_factory: Callable[[], Callable[[str], str]],
    *,
    parallel_calls: int = 8,
) -> DataFrame:
    """Add an `answer` or `error` to each prompt, so one failed call does not affect the others.

    Each task calls `client_factory` once to get a function that maps a prompt to an answer. The
    result is materialized so that later reads do not call the model again.
    """

    def answer_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = client_factory()

        def try_complete(prompt: str) -> tuple[str | None, str | None]:
            try:
                return complete(prompt), None
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"

        for batch in batches:
            results = [try_complete(prompt) for prompt in batch["prompt"]]
            yield batch.join(
                pd.DataFrame(results, index=batch.index, columns=["answer", "error"])
            )

    result_fields = [StructField(name, StringType()) for name in ("answer", "error")]
    schema = StructType([*prompts.schema.fields, *result_fields])
    return store(
        prompts.repartition(parallel_calls).mapInPandas(answer_partition, schema)
    )
