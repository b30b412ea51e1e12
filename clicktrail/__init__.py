"""Session analytics and session-based recommendation on Apache Spark."""

from clicktrail.errors import InputError
from clicktrail.recommender import ModelServer, Recommender
from clicktrail.session import build_session

__all__ = ["InputError", "ModelServer", "Recommender", "build_session"]
