"""Column expressions for the trip attributes of a purchase."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from farelake.functions.numeric import bin_label, to_indicator

# Source-data sentinel for a missing place or carrier, and the label for trips with no return leg.
MISSING_VALUE = "0"
NO_RETURN_LABEL = "Sem Volta"

# Ticket band labels mapped to their inclusive upper bounds.
TICKET_BANDS = {
    "1 Ticket": 1,
    "2 Tickets": 2,
    "3 Tickets": 3,
    "4-5 Tickets": 5,
    "6+ Tickets": 100,
}


def route(origin: Column | str, destination: Column | str) -> Column:
    """Format a route as ``origin -> destination``."""
    return concat(origin, lit(" -> "), destination)


def return_route(return_origin: Column, return_destination: Column) -> Column:
    """Format the route of the return leg, using ``NO_RETURN_LABEL`` for one-way trips."""
    return when(return_destination == MISSING_VALUE, NO_RETURN_LABEL).otherwise(
        route(return_origin, return_destination)
    )


def carrier_pair(carrier: Column, return_carrier: Column) -> Column:
    """Format the outbound and return carriers as ``carrier + return_carrier``."""
    return concat(carrier, lit(" + "), return_carrier)


def is_same_carrier(carrier: Column, return_carrier: Column) -> Column:
    """Return 1 if both legs have the same non-missing carrier, otherwise 0."""
    return to_indicator((carrier == return_carrier) & (carrier != MISSING_VALUE))


def mirror_route(
    origin: Column,
    destination: Column,
    return_origin: Column,
    return_destination: Column,
) -> Column:
    """Return 1 if a return leg exists and is the reverse of the outbound leg, otherwise 0."""
    is_reversed = (return_destination == origin) & (return_origin == destination)
    return to_indicator((return_destination != MISSING_VALUE) & is_reversed)


def ticket_band(tickets: Column) -> Column:
    """Map a ticket count to its band label; null for counts below 1 or above 100."""
    return bin_label(tickets, above=0, upper_edges=TICKET_BANDS)
