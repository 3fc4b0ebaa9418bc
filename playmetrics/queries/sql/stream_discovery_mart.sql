FROM ${discovery_mart}
