"""Tables, data quality reports and analyses for the pear plot data."""
