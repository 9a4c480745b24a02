"""Tables built incrementally from inputs that are mostly append-only but occasionally have rows deleted."""

from __future__ import annotations

from metrolens.sinks.outputs import Outputs
from metrolens.sources.tables import InputTables


class DerivedTable:
    """The versioned location of the table ``name``, built incrementally from the input tables ``sources``.

    While the sources are only appended to, each run reuses the previous run's directory. When ingest deletes rows
    from a source because a file was revised, the existing result becomes stale. Later runs then write to a new
    generation's directories, and readers see the previous result until the new one is published.
    """

    def __init__(
        self, inputs: InputTables, outputs: Outputs, name: str, *sources: str
    ) -> None:
        self._inputs = inputs
        self._outputs = outputs
        self._name = name
        self._sources = sources
        self._generation = self._withdrawals()

    def path(self, table: str | None = None) -> str:
        """Return this generation's directory for the table, or for an auxiliary ``table`` of the same job."""
        return f"{self._outputs.tables.root}/{self._folder(table or self._name)}"

    def publish(self) -> None:
        """Point readers of the table to this generation's directory."""
        self._require_same_generation()
        self._outputs.tables.point_to(self._name, self._folder(self._name))

    def _folder(self, name: str) -> str:
        return f"{name}.{self._generation}" if self._generation else name

    def _withdrawals(self) -> int:
        return sum(map(self._inputs.generation, self._sources))

    def _require_same_generation(self) -> None:
        if self._withdrawals() != self._generation:
            source_names = " or ".join(self._sources)
            raise RuntimeError(
                f"Rows were withdrawn from {source_names} while it was being read; run again."
            )
