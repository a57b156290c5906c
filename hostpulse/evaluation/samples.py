"""Filter predicates that select valid samples for evaluation."""

from hostpulse.functions.numeric import is_finite

HAS_LABEL = "y_true IN (0, 1)"
HAS_VERDICT = "y_pred IN (0, 1)"
HAS_SCORE = is_finite("score")
HAS_TIME = "log_timestamp IS NOT NULL"

BY_MODEL = ("model",)
