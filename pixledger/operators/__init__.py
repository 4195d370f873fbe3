"""DataFrame transformations. They write nothing outside the shared checkpoint directory."""
