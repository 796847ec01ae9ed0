"""Column rules shared by the operators (see ``stockroom.functions.rules``)."""
