"""Insert plans for rows supplied as lists of column names and text literals."""
