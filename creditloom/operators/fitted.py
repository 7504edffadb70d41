"""Fitted transformers, whose state is learned from training data, saved, and applied unchanged to other data."""

from dataclasses import fields
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.sources.files import Location

STATE_FILE = "state.json"


class FittedTransformer:
    """Base class for dataclasses that hold fitted state and implement ``transform(df)``.

    Plain fields are saved as readable JSON, DataFrame fields (state that can grow with the data) as
    Parquet, and nested transformers in subdirectories. Nothing is pickled.
    """

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformer; each row's result is independent of the other rows of ``df``."""
        raise NotImplementedError

    def save(self, location: Location) -> Self:
        """Save the state and return a reloaded copy, which no longer depends on the training data."""
        self.write(location)
        return self.load(location)

    def write(self, location: Location) -> None:
        """Write the state to a directory."""
        state = {}
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, FittedTransformer):
                value.write(location / field.name)
            elif isinstance(value, DataFrame):
                state[field.name] = (
                    (location / field.name).write_table(value).schema.jsonValue()
                )
            else:
                state[field.name] = value
        # Written last as a commit marker: without this file, the state is incomplete and can't be loaded.
        (location / STATE_FILE).write_json(state)

    @classmethod
    def load(cls, location: Location) -> Self:
        """Load state saved by :meth:`save`."""
        state = (location / STATE_FILE).read_json()
        for field in fields(cls):
            if field.type is DataFrame:
                state[field.name] = (location / field.name).read_table(
                    StructType.fromJson(state[field.name])
                )
            elif field.name not in state:
                state[field.name] = field.type.load(location / field.name)
        return cls(**state)
