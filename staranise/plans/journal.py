"""Persistent build journal that tracks which layers are complete."""

from itertools import takewhile
from typing import NamedTuple

from staranise.plans.model import LAYERS, get_model_table, list_layer_tables
from staranise.storage import files
from staranise.storage.warehouse import Warehouse

STARTED, FINISHED = "started", "finished"


class Event(NamedTuple):
    """The start or completion of a layer in a build run."""

    run: int
    layer: str
    kind: str


class Journal:
    """Append-only event log. Each event is encoded in the name of an empty file, which prevents partial writes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._folder = warehouse.side_folder("journal")
        entries = [
            name.split("-") for name in files.list_names(warehouse.spark, self._folder)
        ]
        self._events = [
            Event(int(run_number), layer, kind)
            for _, run_number, layer, kind in entries
        ]

    def next_run(self) -> int:
        """Return the next run number, starting at 1."""
        return max((event.run for event in self._events), default=0) + 1

    def record(self, run_number: int, layer: str, kind: str) -> None:
        """Append an event to the journal."""
        files.create_text_file(
            self._warehouse.spark,
            f"{self._folder}/{len(self._events):08d}-{run_number}-{layer}-{kind}",
            "",
        )
        self._events.append(Event(run_number, layer, kind))

    def unfinished_layers(self) -> tuple[str, ...]:
        """Return the layers that a resumed build must write.

        A layer is unfinished if its completion was not recorded or any of its tables is missing or incomplete.
        Starting a layer makes all downstream layers stale.
        """
        completed_count = 0
        for event in self._events:
            layer_index = LAYERS.index(event.layer)
            if event.kind == STARTED:
                completed_count = min(completed_count, layer_index)
            elif layer_index == completed_count:
                completed_count += 1
        finished_layers = takewhile(self._is_stored, LAYERS[:completed_count])
        return LAYERS[len(list(finished_layers)) :]

    def _is_stored(self, layer: str) -> bool:
        return all(
            get_model_table(self._warehouse, name).exists()
            for name in list_layer_tables(layer)
        )
