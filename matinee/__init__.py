"""Matinee: Spark data pipelines for a movie recommender.

Activity logs are processed into bronze, silver and gold tables, which are used to train recommendation models.
The models serve requests, and the serving logs feed watch-through, experiment, drift and lineage reports.
"""

__version__ = "0.1.0"
