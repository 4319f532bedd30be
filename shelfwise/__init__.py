"""shelfwise: library holds analytics on Spark.

The package measures demand (patron holds) against supply (active copies and
copies on order) for every held title and volume of a library catalog, and
builds the three mutually exclusive staff reports from it:

* system-wide: titles and volumes with too many active holds per copy,
* ninety-day: titles and volumes with copies but a hold waiting ninety days,
* no copies: held titles and volumes with no active copy and nothing on order,
  routed to the staff department that should act on them.

Every job is a lazy DataFrame plan over whole source tables; Catalyst and
adaptive query execution choose the physical strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
