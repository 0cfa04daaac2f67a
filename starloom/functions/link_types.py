"""Link types for relationships between parties, units, accounts and products."""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.digests import classification_id, classification_text


class LinkType(Enum):
    """A link type, identified by its classification scheme and value in the source tables."""

    CUSTOMER_UNIT = ("IP_X_IP_TP", "IP_X_OU")
    CUSTOMER_LOCATION = ("IP_X_CL_TP", "IP_X_LO_TP")
    PARENT = ("IP_X_IP_TP", "PARENT")
    RELATED = ("IP_X_IP_TP", "RELATED")
    MAIN_PRODUCT = ("AR_X_PD_TP", "MASTER_PRODUCT")
    HOLDER = ("AR_X_IP_TP", "AR_X_CST")
    BOOKING_UNIT = ("AR_X_IP_TP", "AR_X_OU")

    def text(self) -> Column:
        """Return the type's readable name."""
        return classification_text(*map(F.lit, self.value))

    def type_id(self) -> Column:
        """Return the hashed id stored in ``rltnp_tp_id`` for links of this type."""
        return classification_id(*map(F.lit, self.value))


def is_of_type(*link_types: LinkType) -> Column:
    """Check whether a link row has one of the given types."""
    return F.col("rltnp_tp_id").isin([link_type.type_id() for link_type in link_types])


def decode_link_type(link_types: Iterable[LinkType], otherwise: str) -> Column:
    """Return the readable name of a link row's type, or ``otherwise`` if not in ``link_types``."""
    cases = [
        F.when(is_of_type(link_type), link_type.text()) for link_type in link_types
    ]
    return F.coalesce(*cases, F.lit(otherwise))
