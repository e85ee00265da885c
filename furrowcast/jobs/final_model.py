"""End-to-end pipeline from the site table to a saved irrigation model and its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrowcast.columns import SITE_DAY
from furrowcast.functions.names import FEATURE_SEPARATOR
from furrowcast.jobs.feature_search import BEST_MODEL, SearchSettings, search_features
from furrowcast.jobs.model_dataset import build_from_responses
from furrowcast.jobs.weather import RESPONSES, fetch_weather
from furrowcast.learning.model import load_model, read_catalogue
from furrowcast.learning.scoring import predict, residuals
from furrowcast.sources.files import join_path
from furrowcast.sources.model_tables import read_model_table
from furrowcast.sources.tables import publish, table_path
from furrowcast.sources.transport import HttpTransport, Transport
from furrowcast.sources.weather_service import ARCHIVE_URL


def build_final_model(
    sites: DataFrame,
    output: str,
    transport: Transport = HttpTransport(),
    settings: SearchSettings = SearchSettings(),
    endpoint: str = ARCHIVE_URL,
) -> DataFrame:
    """Fetch the sites' weather, build the proxy model table and run `search_and_predict`.

    Each step writes its result to `output`. Invalid sites and failed requests are quarantined in
    failed_sites and invalid response bodies in refused_responses; none of them produces an output
    row. A restart requests only the sites that have no stored response body.
    """
    spark = sites.sparkSession
    fetch_weather(sites, output, transport, endpoint)
    build_from_responses(spark, join_path(output, RESPONSES), output)
    return search_and_predict(spark, output, settings)


def search_and_predict(
    spark: SparkSession, folder: str, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Select features, tune and save a model on the table in `folder`, then score that table.

    Training uses only complete rows, and each fold needs at least two. The result, also written as
    `predictions`, contains all rows, with a null prediction where any of the selected `features`
    is null.
    """
    search_features(spark, folder, folder, settings)
    model = load_model(
        read_catalogue(spark, table_path(folder, "saved_models")), BEST_MODEL
    )
    table, metadata = read_model_table(spark, folder)
    with_feature_names = table.withColumn(
        "features", lit(FEATURE_SEPARATOR.join(model.features))
    )
    predictions = residuals(
        predict(with_feature_names, model),
        [*SITE_DAY, "features"],
        metadata["target_col"],
    )
    return publish(predictions, folder, "predictions")
