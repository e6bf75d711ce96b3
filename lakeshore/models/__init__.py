"""Text, vector and sales models, and the Spark jobs that train them."""
