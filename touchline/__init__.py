"""Lead attribution, customer journeys and data-quality checks on PySpark."""

from touchline.settings import Settings

__all__ = ["Settings"]
