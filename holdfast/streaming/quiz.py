"""Deduplicate an out-of-order stream of quiz answers to each user's first quiz."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.signup import first_row_agg
from holdfast.schema import user_join_key, user_key
from holdfast.sources.batch_table import latest_per_key
from holdfast.sources.roles import QUIZ_ANSWERS, QUIZZES
from holdfast.streaming.job import StreamJob


class FirstQuizStream(StreamJob):
    """Keeps each user's quiz with the lowest ``row_seq``, along with their response count.

    ``dropDuplicates`` would keep the first row to arrive. An aggregation lets a late row with a
    lower ``row_seq`` replace it.
    """

    inputs = (QUIZZES,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, latest_per_key(*user_join_key()))

    def changes(self, quiz_answers: DataFrame) -> DataFrame:
        return (
            quiz_answers.filter("user_id IS NOT NULL")
            .groupBy(*user_key())
            .agg(
                first_row_agg(["row_seq", *QUIZ_ANSWERS]),
                F.expr("count(*) AS times_answered"),
            )
            .select(*user_key(), "first.*", "times_answered")
        )
