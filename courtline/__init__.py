"""Spark jobs for player form, over/under models and bet settlement."""

from courtline.days import ALL_DAYS, DayRange

__all__ = ["ALL_DAYS", "DayRange"]
