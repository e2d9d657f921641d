"""Question-and-answer forum queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.joins import cogroup_lists


def questions_with_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question id on either side, the sorted texts of its questions and of its answers.

    ``questions`` and ``answers`` are (question_id, text); a side without rows
    for an id gives an empty list, and repeated texts are kept.
    """
    return cogroup_lists(questions, answers, "question_id", "text", "text", "questions", "answers")
