"""A model registry that stores numbered versions as folders on shared storage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from creditloom.sources.files import Location
from creditloom.sources.schemas import CUSTOMER_KEY

PUBLISHED_FILE = "published.json"


@dataclass(frozen=True)
class ModelVersion:
    """A trained model's folder and the output tables common to all model types."""

    location: Location

    @property
    def scores(self) -> DataFrame:
        """Key, target, split and score of every labelled applicant."""
        return (self.location / "scores").read_for_shuffles()

    def with_split(self, applicants: DataFrame) -> DataFrame:
        """Add the ``split`` column to ``applicants``, keeping only those the model was trained or tested on."""
        return applicants.join(self.scores.select(CUSTOMER_KEY, "split"), CUSTOMER_KEY)

    @property
    def metrics(self) -> DataFrame:
        """Summary metrics for the train and test splits."""
        return (self.location / "metrics").read_table()

    @property
    def bands(self) -> DataFrame:
        """Quantile bands of the train and test scores."""
        return (self.location / "bands").read_table()


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of model versions (``v1``, ``v2``, ...). A version is visible only once published, and is then immutable."""

    location: Location

    def _latest_number(self) -> int:
        versions = sorted(
            int(name[1:])
            for name in self.location.children()
            if re.fullmatch(r"v\d+", name)
        )
        return next(
            (
                number
                for number in reversed(versions)
                if (self.version(number) / PUBLISHED_FILE).exists()
            ),
            0,
        )

    def version(self, number: int) -> Location:
        """Return the location of the given version."""
        return self.location / f"v{number}"

    def latest(self) -> Location | None:
        """Return the location of the latest published version, or ``None`` if there is none."""
        number = self._latest_number()
        return self.version(number) if number else None

    @contextmanager
    def new_version(self, trained_on: str) -> Iterator[Location]:
        """Yield the next version's location and publish it if the block succeeds.

        Retrying an interrupted training run yields the same location, so it can resume from its partial output.
        """
        with self.location.lock():
            pending_version = self.version(self._latest_number() + 1)
            yield pending_version
            (pending_version / PUBLISHED_FILE).write_json(
                {"published": datetime.now(UTC).isoformat(), "trained_on": trained_on}
            )
