"""Jobs and reports, with one package per business domain. Each takes a Spark session and a data location."""
