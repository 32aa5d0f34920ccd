"""General DataFrame -> DataFrame operators, configured by column names."""
