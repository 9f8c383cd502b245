"""Multi-stage report plans and the refresh jobs that store them."""
