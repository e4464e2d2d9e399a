"""Hospital plans: loaders, reports, dashboard datasets and analyses."""
