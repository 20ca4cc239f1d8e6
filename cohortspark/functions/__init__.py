"""Column-level functions (``Column -> Column``), all built-in Spark
expressions so they stay inside whole-stage code generation."""

from .codes import (column_name, episode_number, max_of_list, normalize_code,
                    observation_code, observation_value, patient_number,
                    shorten_label, system_rank)

__all__ = ["column_name", "episode_number", "max_of_list", "normalize_code",
           "observation_code", "observation_value", "patient_number",
           "shorten_label", "system_rank"]
