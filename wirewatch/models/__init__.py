"""Train, save, apply and compare models that classify network connections."""
