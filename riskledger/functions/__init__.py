"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from riskledger.functions.codes import hour_of, is_valid_time, self_flag
from riskledger.functions.ids import clean_id, is_blank, strip_space

__all__ = ["clean_id", "hour_of", "is_blank", "is_valid_time", "self_flag", "strip_space"]
