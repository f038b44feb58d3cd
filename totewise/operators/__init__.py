"""DataFrame operators of the fulfilment jobs."""
