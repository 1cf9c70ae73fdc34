"""Train separate models for each physical door on every platform in a network.

Standard model ids contain only car, door and operation, which is sufficient for a single platform. Network
ids add station and line, so the whole network trains in one job and each platform can load only its models.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.identity import model_id
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.training import ModelSet, Training
from doorpulse.schemas import DOOR_KEYS
from doorpulse.settings import Settings

NETWORK_KEYS = (*DOOR_KEYS, "operation")


def _encode_network_id(*keys: Column | str) -> Column:
    """Build a network model id. Keys are URL-encoded so they round-trip even if empty or containing a slash."""
    return F.concat_ws("/", F.lit("network"), *map(F.url_encode, keys))


def train_network(features: DataFrame, settings: Settings = Settings()) -> Training:
    keyed_df = features.withColumn("model_id", _encode_network_id(*NETWORK_KEYS))
    return Training(Scaling(keyed_df).training_set(), settings)


def with_network_keys(df: DataFrame) -> DataFrame:
    """Add station, line, car, door and operation columns parsed from the network ``model_id``."""
    return df.withColumns(
        {
            key: F.url_decode(F.split("model_id", "/")[i])
            for i, key in enumerate(NETWORK_KEYS, 1)
        }
    )


def get_platform_models(network: ModelSet, station: str, line: str) -> ModelSet:
    """Return one platform's models with standard ids, ready for scoring. The filter is pushed down to the file scan."""

    def filter_to_platform(df: DataFrame) -> DataFrame:
        platform_df = df.filter(
            F.col("model_id").startswith(
                _encode_network_id(F.lit(station), F.lit(line), F.lit(""))
            )
        )
        return (
            with_network_keys(platform_df)
            .withColumn("model_id", model_id("individual"))
            .select(*df.columns)
        )

    return ModelSet(
        filter_to_platform(network.models), filter_to_platform(network.distributions)
    )
