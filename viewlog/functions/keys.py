"""Clean-up of dirty subscriber and device keys.

Profiles compare keys exactly as given; these builders are for the reports
that look for keys split by case, spacing or separator style.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t-\r and \x1c-\x1f, NEL, and every space separator
# (no-break space U+00A0 included), the set Python's str.strip() removes.
WHITE_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip_white_space(value: Column) -> Column:
    """``value`` without leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(value, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalise_contract(contract: Column) -> Column:
    """Contract key with surrounding white space removed, upper-cased (Unicode upper case)."""
    return F.upper(strip_white_space(contract))


def normalise_device(mac: Column) -> Column:
    """Device address without ``:`` and ``-`` separators, upper-cased.

    ``0a:1b:2c:3d:4e:5f`` and ``0A1B2C3D4E5F`` are the same device.
    """
    return F.upper(F.regexp_replace(mac, "[:-]", ""))
