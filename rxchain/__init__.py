"""rxchain: supply-chain analytics for medicine order data on Apache Spark.

The package turns a table of medicine order lines (each line passing a raw
material supplier, a manufacturer, a distributor and a retailer) into the
tables a planning team works from: cleaned and typed orders, inventory
features, monthly demand, demand spikes, per-product forecasts, a shelf-life
regression, geographic heat grids and data-quality reports.

Every operator is a ``DataFrame -> DataFrame`` function that Catalyst can
optimise as a whole; per-product model fitting runs as grouped Pandas UDFs
over monthly aggregates, so no step collects data on the driver.
"""

__version__ = "0.1.0"
