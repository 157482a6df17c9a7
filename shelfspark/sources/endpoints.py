"""Broker, database and folder endpoints, specified as a Spark data source format and its options."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Endpoint:
    """A file location if the options have a `path`, else a service. Options may hold passwords, so repr omits them."""

    format: str
    options: dict[str, str] = field(repr=False)

    @classmethod
    def parse(
        cls, format: str, options: Sequence[str], default_path: str
    ) -> "Endpoint":
        """Parse name=value options into an endpoint. With no options, use files at `default_path`."""
        if not all("=" in option for option in options):
            raise ValueError("an option must be written as name=value")
        return cls(
            format,
            dict(option.split("=", 1) for option in options) or {"path": default_path},
        )

    @property
    def path(self) -> str | None:
        return self.options.get("path")

    def digest(self, base_dir: str) -> str:
        """Return a short hash of the location. Paths under `base_dir` keep the same hash if that folder is moved."""
        location = self.path.removeprefix(base_dir) if self.path else self.format
        return hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:12]
