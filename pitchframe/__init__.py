"""Load, audit and analyse football match events with Spark."""

from pitchframe.schema import Landing, Tables
from pitchframe.session import get_session
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.store import MatchStore

__all__ = ["DataFolder", "Landing", "MatchStore", "Tables", "get_session"]
