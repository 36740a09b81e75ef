"""Read and write predictions in the published CSV format."""

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import require_replaceable
from starcast.sources.scratch import materialize
from starcast.sources.text_lines import number_lines, with_position

# Consumers expect this exact header, spaces included.
HEADER = ("user_id", " business_id", " prediction")

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(
    predictions: DataFrame, path: str, preserve_order: bool = False
) -> None:
    """Write predictions as CSV part files, each with a header, overwriting any previous output.

    IDs containing a comma, quote or line break are quoted. Every line feed is written as CRLF, even inside quotes.
    With ``preserve_order``, rows are ordered by ``line_no`` across part files in name order, at the cost of a sort.
    """
    require_replaceable(predictions.sparkSession, path)
    if preserve_order:
        predictions = predictions.orderBy("line_no")
    output_df = predictions.select("user_id", "business_id", "prediction").toDF(*HEADER)
    # The writer quotes a first field that starts with the comment character, so use one that is quoted anyway.
    output_df.write.options(
        **CSV_OPTIONS, lineSep="\r\n", emptyValue="", comment=","
    ).mode("overwrite").csv(path)


def read_predictions(
    spark: SparkSession, path: str, number: str | None = None
) -> DataFrame:
    """Read the output of :func:`write_predictions`, preserving IDs exactly.

    If given, ``number`` names a leading column of 1-based row numbers, assigned across part files in name order.
    """
    reader = spark.read.schema("user_id string, business_id string, prediction double")
    predictions = reader.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path
    )
    if number:
        predictions = number_lines(
            materialize(with_position(predictions), "published"), number
        )
    return predictions.fillna("")
