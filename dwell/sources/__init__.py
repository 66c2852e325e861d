"""Reading the input tables and writing the package's own stores."""
