"""Column expressions shared by the operators. All are Spark built-ins, so they stay in codegen."""

from lakesteward.functions.columns import (as_of_literal, base_name, extension_of, mb_2dp,
                                           mb_thousandths, name_token, sha256_hex, utc_date,
                                           zone_of)

__all__ = ["as_of_literal", "base_name", "extension_of", "mb_2dp", "mb_thousandths",
           "name_token", "sha256_hex", "utc_date", "zone_of"]
