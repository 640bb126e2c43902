"""Where jobs keep intermediate tables: the folder that every machine of the cluster shares."""

from __future__ import annotations

from reelstats.sources.scratch import new_folder, shared_folder, stored

__all__ = ["new_folder", "shared_folder", "stored"]
